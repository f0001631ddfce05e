WITH searches(search_no, text, tier) AS (
    VALUES (1, 'Market', NULL), (2, 'market', 'Critical'), (3, '(e.', NULL), (4, 'É', NULL), (5, '', 'Low')
)
SELECT search_no, cluster_id, priority_rank, priority_tier, epi, sample_location, dominant_police_station
FROM searches
JOIN described_zones ON coalesce(tier = priority_tier, true)
    AND (contains(lower(sample_location), lower(text)) OR contains(lower(dominant_police_station), lower(text)))
QUALIFY row_number() OVER (PARTITION BY search_no ORDER BY priority_rank) <= 200
