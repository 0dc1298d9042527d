-- The ids of the staged batches without any fault.
SELECT batch_id FROM batch_lots
EXCEPT SELECT batch_id FROM $quarantine_staged_batches
EXCEPT SELECT batch_id FROM $domain_violations
