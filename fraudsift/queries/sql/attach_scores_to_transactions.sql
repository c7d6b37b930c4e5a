SELECT txn_id, detector, trial, data_split, prediction, score, step, txn_type, amount, name_orig,
       name_dest, log.is_fraud
FROM detector_scores JOIN transaction_log AS log USING (txn_id)
