-- Scores us_aqi against the list history, for the rows of a relation called histories.
WITH exact AS (
    SELECT
        *,
        coalesce(len(history), 0) AS n,
        [((us_aqi - earlier) * 10000)::HUGEINT FOR earlier IN history] AS gaps,
        list_sum(gaps) AS excess,
        n * list_sum([gap * gap FOR gap IN gaps]) - excess * excess AS scatter
    FROM histories
)
SELECT
    * EXCLUDE (history, gaps, excess, scatter),
    list_avg(history) AS mean,
    CASE WHEN n > 1 THEN sqrt(scatter / (n * (n - 1))) / 10000 END AS deviation,
    (us_aqi - mean) / nullif(deviation, 0) AS aqi_z_score,
    coalesce(scatter > 0 AND excess > 0 AND 4 * excess * excess * (n - 1) >= 25 * n * scatter, false)
        AS is_aqi_anomaly
FROM exact
