WITH placed AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY user_id ORDER BY ts DESC NULLS LAST, event_id DESC, value DESC NULLS LAST
        ) AS place
    FROM $events
    WHERE user_id IS NOT NULL
), newest12 AS (
    SELECT
        user_id,
        CASE WHEN count(value) < count(*) THEN NULL WHEN count(*) = 1 THEN 0
            ELSE regr_slope(value, place) END AS trend_12_value
    FROM placed
    WHERE place <= 12
    GROUP BY user_id
), newest24 AS (
    SELECT
        user_id,
        CASE WHEN count(value) < count(*) THEN NULL WHEN count(*) = 1 THEN 0
            ELSE regr_slope(value, place) END AS trend_24_value
    FROM placed
    WHERE place <= 24
    GROUP BY user_id
), newest60 AS (
    SELECT
        user_id,
        CASE WHEN count(value) < count(*) THEN NULL WHEN count(*) = 1 THEN 0
            ELSE regr_slope(value, place) END AS trend_60_value
    FROM placed
    WHERE place <= 60
    GROUP BY user_id
), newest120 AS (
    SELECT
        user_id,
        CASE WHEN count(value) < count(*) THEN NULL WHEN count(*) = 1 THEN 0
            ELSE regr_slope(value, place) END AS trend_120_value
    FROM placed
    WHERE place <= 120
    GROUP BY user_id
), ends AS (
    SELECT user_id, arg_min(value, place) AS latest_value, arg_max(value, place) AS earliest_value
    FROM placed
    WHERE value IS NOT NULL
    GROUP BY user_id
)
SELECT *, earliest_value - latest_value AS value_change
FROM (SELECT user_id, count(*) AS n_rows FROM placed GROUP BY user_id)
LEFT JOIN newest12 USING (user_id)
LEFT JOIN newest24 USING (user_id)
LEFT JOIN newest60 USING (user_id)
LEFT JOIN newest120 USING (user_id)
LEFT JOIN ends USING (user_id)
