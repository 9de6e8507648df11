WITH bands AS (
    SELECT * FROM $outcome_bins WHERE feature LIKE 'ext_source_%' AND bin IS NOT NULL
), approved AS (
    SELECT
        cut.feature AS score_name, cut.bin AS band, cut.low AS cutoff,
        sum(other.n_repaid) FILTER (other.low >= cut.low) AS repaid,
        sum(other.n_defaults) FILTER (other.low >= cut.low) AS defaulted,
        sum(other.n_repaid) AS all_repaid,
        sum(other.n_defaults) AS all_defaulted
    FROM bands AS cut JOIN bands AS other USING (feature)
    GROUP BY ALL
)
SELECT
    score_name, band, cutoff,
    repaid + defaulted AS n_approved,
    n_approved / (all_repaid + all_defaulted) AS approval_rate,
    defaulted / n_approved AS default_rate,
    repaid / nullif(all_repaid, 0) - defaulted / nullif(all_defaulted, 0) AS separation
FROM approved
