SELECT
    sk_id_curr,
    ext_source_3,
    amt_credit,
    row_number() OVER (ORDER BY ext_source_3 NULLS LAST, amt_credit DESC NULLS LAST, sk_id_curr) AS review_rank
FROM $all_applications
