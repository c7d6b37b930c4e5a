-- The log with the code of each known type.
SELECT *, (list_position(['CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER'], txn_type) - 1)
              ::INTEGER AS type_code
FROM transaction_log
