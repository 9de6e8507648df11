WITH applications AS (
    SELECT *, CASE WHEN target IS NOT NULL THEN CAST((sk_id_curr % 5 + 5) % 5 + 1 AS INTEGER) END AS fold
    FROM $all_applications
    WHERE is_valid
), compared AS (
    SELECT
        own.sk_id_curr,
        own.target,
        own.fold,
        other.target AS outcome,
        own.organization_type IS NOT DISTINCT FROM other.organization_type AS same_employer,
        own.occupation_type IS NOT DISTINCT FROM other.occupation_type AS same_occupation,
        own.name_income_type IS NOT DISTINCT FROM other.name_income_type AS same_income
    FROM applications AS own
    LEFT JOIN applications AS other ON other.fold != coalesce(own.fold, 0)
)
SELECT
    sk_id_curr,
    target,
    fold,
    (count_if(same_employer AND outcome = 1) + 20 * avg(outcome)) / (count_if(same_employer) + 20) AS organization_type_rate,
    (count_if(same_occupation AND outcome = 1) + 20 * avg(outcome)) / (count_if(same_occupation) + 20) AS occupation_type_rate,
    (count_if(same_income AND outcome = 1) + 20 * avg(outcome)) / (count_if(same_income) + 20) AS name_income_type_rate
FROM compared
GROUP BY ALL
