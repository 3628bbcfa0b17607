-- The round trip changes nothing.
SELECT * FROM $table_scan
