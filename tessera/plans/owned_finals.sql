-- Final metric rows of datasets that have an owner.
SELECT f.* FROM final_metrics f
WHERE f.dataset_id IN (SELECT dataset_id FROM datasets WHERE owner_id IS NOT NULL)
