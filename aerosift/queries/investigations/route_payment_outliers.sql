SELECT *, avg(amount) OVER way AS route_mean, stddev_pop(amount) OVER way AS route_stddev
FROM routed_payments
WINDOW way AS (PARTITION BY source, destination)
QUALIFY amount > route_mean + 3 * route_stddev + 1e-7
