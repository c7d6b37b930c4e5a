-- One row per log row and numeric column; the value is null unless it is finite.
SELECT column_name, CASE WHEN isfinite(value) THEN value END AS value
FROM (
    SELECT unnest(['step', 'amount', 'old_balance_orig', 'new_balance_orig', 'old_balance_dest',
                   'new_balance_dest', 'is_fraud', 'is_flagged_fraud']) AS column_name,
           unnest([step, amount, old_balance_orig, new_balance_orig, old_balance_dest,
                   new_balance_dest, is_fraud, is_flagged_fraud]::DOUBLE[]) AS value
    FROM transaction_log
)
