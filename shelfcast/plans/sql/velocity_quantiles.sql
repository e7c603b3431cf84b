-- Linearly interpolated quantiles of the velocity, exact between equal neighbours.
WITH sorted AS (
    SELECT count(*) AS skus, list(units_per_day ORDER BY units_per_day) AS rates FROM sales_velocity
), places AS (
    SELECT *, CAST(quantile_pct AS DOUBLE) / 100 * (skus - 1) AS place
    FROM (SELECT *, unnest([60, 75, 90]) AS quantile_pct FROM sorted)
), neighbours AS (
    SELECT *, rates[CAST(floor(place) AS BIGINT) + 1] AS low, rates[CAST(ceil(place) AS BIGINT) + 1] AS high FROM places
)
SELECT quantile_pct, skus, low + (high - low) * (place - floor(place)) AS cutoff FROM neighbours
