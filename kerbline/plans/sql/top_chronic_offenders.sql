SELECT
    vehicle_number,
    row_number() OVER (ORDER BY total_cis DESC, vehicle_number) AS offender_rank,
    n_violations, total_cis, zones_hit
FROM offender_profiles
WHERE n_violations >= 3
QUALIFY offender_rank <= 20
