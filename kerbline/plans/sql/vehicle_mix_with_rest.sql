SELECT sort_rank::INT AS slot, vehicle_type AS label, count FROM vehicle_breakdown WHERE sort_rank <= 7
UNION ALL
SELECT 8, 'Others', coalesce(sum(count), 0)::BIGINT FROM vehicle_breakdown WHERE sort_rank > 7
