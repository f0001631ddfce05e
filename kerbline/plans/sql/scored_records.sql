SELECT
    *,
    trunc(latitude / (150 / 111000))::BIGINT AS grid_lat_idx,
    trunc(longitude / (150 / (111000 * cos(radians(13)))))::BIGINT AS grid_lon_idx,
    grid_lat_idx || '_' || grid_lon_idx AS cluster_id
FROM labelled_records
WHERE cis > 0
