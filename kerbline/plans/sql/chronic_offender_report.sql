SELECT
    (SELECT y FROM offender_concentration_curve WHERE x = 1) AS top_1_pct_cis_share,
    (SELECT y FROM offender_concentration_curve WHERE x = 5) AS top_5_pct_cis_share,
    (SELECT y FROM offender_concentration_curve WHERE x = 10) AS top_10_pct_cis_share,
    (SELECT y FROM offender_concentration_curve WHERE x = 20) AS top_20_pct_cis_share,
    count(*) FILTER (n_violations >= 3) AS chronic_count,
    round_even(10000 * chronic_count / greatest(count(*), 1), 0) / 100 AS chronic_population_share_pct,
    coalesce(round_even(10000 * sum(cis) FILTER (n_violations >= 3) / sum(cis), 0) / 100, 0) AS chronic_cis_share_pct,
    count(*) AS total_unique_vehicles
FROM ranked_vehicles
