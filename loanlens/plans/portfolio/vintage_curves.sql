WITH loans AS (
    SELECT
        product,
        CAST(floor(min(month) / 12) * 12 AS BIGINT) AS vintage,
        coalesce(min(month) FILTER (dpd > 30), max(month)) - min(month) AS life,
        max(dpd) > 30 AS went_bad
    FROM $reported_months
    GROUP BY product, sk_id_prev
), ages AS (
    SELECT
        product,
        vintage,
        months_on_book,
        count(*) FILTER (went_bad AND life = months_on_book) AS n_gone_bad,
        count(*) AS n_at_risk
    FROM (SELECT DISTINCT product, vintage, life AS months_on_book FROM loans)
    JOIN loans USING (product, vintage)
    WHERE life >= months_on_book
    GROUP BY ALL
)
SELECT *, 1 - product(1 - n_gone_bad / n_at_risk) OVER (PARTITION BY product, vintage ORDER BY months_on_book) AS bad_share
FROM ages
