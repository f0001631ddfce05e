SELECT
    count(*) FILTER (cis <= 0) AS n_zero,
    count(*) FILTER (cis > 0) AS n_positive,
    avg(cis) FILTER (cis > 0) AS mean_cis,
    median(cis::DOUBLE) FILTER (cis > 0) AS median_cis,
    max(cis::DOUBLE) FILTER (cis > 0) AS max_cis
FROM labelled_records
