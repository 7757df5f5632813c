WITH figures AS (
    SELECT store_key, country, state, square_meters, sum(revenue) AS total,
           sum(revenue) / nullif(square_meters, 0) AS density
    FROM lines GROUP BY store_key, country, state, square_meters
)
SELECT own.country,
       own.total::DOUBLE AS revenue_usd,
       own.square_meters,
       round(own.density::DECIMAL(38, 9), 2)::DOUBLE AS revenue_per_sqm,
       (1 + count(*) FILTER (coalesce(peer.total > own.total, peer.total IS NOT NULL)))::INT AS revenue_rank_in_country,
       (1 + count(*) FILTER (coalesce(peer.density > own.density, peer.density IS NOT NULL)))::INT
           AS productivity_rank_in_country
FROM figures own JOIN figures peer ON peer.country IS NOT DISTINCT FROM own.country
GROUP BY own.store_key, own.country, own.state, own.square_meters, own.total, own.density
