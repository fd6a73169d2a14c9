-- The plan dimension after its upsert.
WITH batch AS {{plan_batch}}
FROM {{plans_merged_with(batch)}}
