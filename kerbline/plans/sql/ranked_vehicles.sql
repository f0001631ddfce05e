-- Vehicles from worst to best. The worst p percent are those with place_pct <= p.
SELECT
    n_violations,
    total_cis::DECIMAL(18, 3) AS cis,
    100 * row_number() OVER (ORDER BY total_cis DESC) / count(*) OVER () AS place_pct
FROM offender_profiles
