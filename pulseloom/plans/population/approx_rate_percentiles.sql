SELECT
    activity,
    landed_day,
    percentile_no,
    len(rates) AS reading_count,
    rates[(len(rates) * percentile_no + 99) // 100] AS rate_estimate
FROM (
    SELECT
        activity,
        landed_day,
        list_sort(list(heart_rate)) AS rates,
        unnest([1, 5, 25, 50, 75, 95, 99]) AS percentile_no
    FROM (SELECT *, CAST(landed_at AS DATE) AS landed_day FROM valid_readings)
    GROUP BY GROUPING SETS ((activity, landed_day), (activity))
)
