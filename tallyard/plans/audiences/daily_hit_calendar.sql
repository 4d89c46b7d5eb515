WITH days AS (
    SELECT unnest(generate_series(min(hit_ts)::DATE, max(hit_ts)::DATE, INTERVAL 1 DAY))::DATE
        AS hit_date
    FROM behavior_hits
)
SELECT hit_date, count(DISTINCT hit_id) AS hits, count(DISTINCT profile_id) AS profiles
FROM days LEFT JOIN behavior_hits ON hit_ts::DATE = hit_date
GROUP BY hit_date
