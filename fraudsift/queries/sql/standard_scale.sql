SELECT txn_id,
       coalesce((COLUMNS(* EXCLUDE (txn_id, is_fraud))::DOUBLE
                 - avg(COLUMNS(* EXCLUDE (txn_id, is_fraud))) OVER ())
                / nullif(stddev_pop(COLUMNS(* EXCLUDE (txn_id, is_fraud))) OVER (), 0), 0) AS "z_\0"
FROM usable_log
