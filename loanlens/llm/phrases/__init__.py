"""Mine frequent phrases using dynamic itemset counting, and identify the collocations among them."""
