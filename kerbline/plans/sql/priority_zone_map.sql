SELECT * FROM hotspot_zones_export WHERE priority_tier IN ('Critical', 'High')
