WITH valid AS (
    SELECT area, date_trunc('month', occurred_at)::DATE AS month_start,
           date_trunc('month', reported_at)::DATE AS filed_in
    FROM incidents
    WHERE occurred_at IS NOT NULL AND reported_at IS NOT NULL
), filings AS (
    SELECT filed_in, count(*) >= greatest(2, median(count(*)) OVER () / 10) AS is_usual
    FROM valid
    GROUP BY filed_in
), dated AS (
    SELECT area, present, date_diff('month', month_start, filed_in) AS delay,
           date_diff('month', month_start, present) AS age
    FROM valid, (
        SELECT coalesce(max(filed_in) FILTER (is_usual), quantile_disc(filed_in, 0.5)) AS present
        FROM filings
    )
    WHERE delay BETWEEN 0 AND 12 AND filed_in <= present
), steps AS (
    SELECT step, count(*) FILTER (delay < step) / count(*) AS in_before
    FROM dated JOIN range(1, 13) months(step) ON step BETWEEN delay AND age
    GROUP BY step
), recent AS (
    SELECT area, (present - to_months(back::INT))::DATE AS month_start,
           count(*) FILTER (age = back) AS reported_count,
           coalesce((SELECT product(in_before) FROM steps WHERE step > back), 1) AS completeness
    FROM dated, range(12) months(back)
    GROUP BY area, present, back
)
SELECT *, reported_count / nullif(completeness, 0) AS expected_count FROM recent
