WITH shares AS (
    SELECT
        *,
        (n_repaid + 0.5) / (nullif(sum(n_repaid) OVER whole, 0) + count(*) OVER whole / 2) AS repaid,
        (n_defaults + 0.5) / (nullif(sum(n_defaults) OVER whole, 0) + count(*) OVER whole / 2) AS defaulted
    FROM $outcome_bins
    WINDOW whole AS (PARTITION BY feature)
)
SELECT
    * EXCLUDE (repaid, defaulted),
    ln(repaid / defaulted) AS woe,
    sum((repaid - defaulted) * ln(repaid / defaulted)) OVER (PARTITION BY feature) AS information_value
FROM shares
