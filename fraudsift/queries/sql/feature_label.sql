SELECT * FROM usable_log
