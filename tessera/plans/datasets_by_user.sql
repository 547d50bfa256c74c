SELECT a.user_id,
    coalesce((SELECT list_sort(list(d.dataset_id)) FROM datasets d WHERE d.owner_id = a.user_id), []) AS dataset_ids,
    (SELECT count(*) FROM datasets d WHERE d.owner_id = a.user_id)::BIGINT AS dataset_count
FROM (SELECT DISTINCT user_id FROM accounts) a
