-- Both trends in all four grains.
WITH labelled AS (
    SELECT trend, hit, unnest(['Минута', 'Час', 'День', 'Неделя']) AS grain,
        unnest([strftime(update_ts, '%Y-%m-%d %H:%M'), strftime(update_ts, '%Y-%m-%d %H'),
            strftime(update_ts, '%Y-%m-%d'), strftime(update_ts, '%G-%V')]) AS time_interval
    FROM latest_hits
)
SELECT trend, grain, time_interval, (sum(count(*)) OVER w)::BIGINT AS total,
    (sum(count(*) FILTER (hit)) OVER w)::BIGINT AS hits
FROM labelled GROUP BY trend, grain, time_interval
WINDOW w AS (PARTITION BY trend, grain ORDER BY time_interval)
