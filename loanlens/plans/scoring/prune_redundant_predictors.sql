WITH RECURSIVE cells AS MATERIALIZED (
    SELECT sk_id_curr, feature, x FROM $saved_stage_cells WHERE target IS NOT NULL
), features AS MATERIALIZED (
    SELECT
        feature,
        count(x) AS n_present,
        count(DISTINCT x) + CAST(count(x) < count(*) AS INTEGER) < 2 AS is_constant,
        row_number() OVER (ORDER BY count(x) DESC, feature) AS place
    FROM cells
    GROUP BY feature
), numbers AS MATERIALIZED (
    SELECT sk_id_curr, place, n_present, x
    FROM cells JOIN features USING (feature)
    WHERE x IS NOT NULL AND feature NOT IN (
        'name_contract_type', 'code_gender', 'flag_own_car', 'name_income_type', 'name_education_type',
        'name_family_status', 'name_housing_type', 'occupation_type', 'weekday_appr_process_start', 'organization_type'
    )
), twins AS MATERIALIZED (
    SELECT a.place AS earlier, b.place AS later, corr(a.x, b.x) AS r
    FROM numbers AS a JOIN numbers AS b ON a.sk_id_curr = b.sk_id_curr AND a.place < b.place
    GROUP BY a.place, b.place, a.n_present, b.n_present
    HAVING isfinite(r) AND abs(r) > 0.95 AND 10 * count(*) >= 9 * (a.n_present + b.n_present - count(*))
), rivals AS MATERIALIZED (
    SELECT place, is_constant, list(earlier) AS earlier_twins FROM features LEFT JOIN twins ON later = place GROUP BY ALL
), decisions(place, kept) AS (
    SELECT CAST(0 AS BIGINT), CAST([] AS BIGINT[])
    UNION ALL
    SELECT rivals.place, IF(is_constant OR list_has_any(kept, earlier_twins), kept, list_append(kept, rivals.place))
    FROM decisions JOIN rivals ON rivals.place = decisions.place + 1
), replaced AS (
    SELECT later AS place, min_by(feature, earlier) AS twin, min_by(r, earlier) AS correlation
    FROM twins JOIN features ON features.place = earlier
    WHERE earlier IN (SELECT unnest(max_by(kept, place)) FROM decisions)
    GROUP BY later
)
SELECT
    feature,
    n_present,
    CASE WHEN is_constant THEN 'constant' WHEN twin IS NULL THEN 'kept' ELSE 'redundant' END AS verdict,
    twin,
    correlation
FROM features LEFT JOIN replaced USING (place)
