"""Toxicity scoring with a weighted lexicon, either learned from labeled documents or supplied by the caller."""
