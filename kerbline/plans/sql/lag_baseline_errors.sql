WITH folded AS (
    SELECT * FROM risk_features JOIN time_folds USING (cluster_id, date, hour, police_station)
), means AS (
    SELECT fold::INT AS fold, avg(total_cis) AS training_mean
    FROM range(5) folds(fold) JOIN folded ON coalesce(test_fold, -1) < fold
    GROUP BY ALL
), guesses AS (
    SELECT
        fold, total_cis,
        unnest(['training_mean', 'lag_1h_cis', 'lag_24h_cis']) AS predictor,
        total_cis - unnest([training_mean, lag_1h_cis, lag_24h_cis]) AS miss
    FROM folded JOIN means ON fold = test_fold
)
SELECT
    fold, predictor,
    count(*) AS n_test,
    if(count(DISTINCT total_cis) > 1, 1 - avg(miss * miss) / var_pop(total_cis), NULL) AS r2,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse
FROM guesses
GROUP BY fold, predictor
