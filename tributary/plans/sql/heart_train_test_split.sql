SELECT DISTINCT patient_id,
       ('0x' || substr(md5('42:' || CAST(patient_id AS VARCHAR)), 1, 8))::UBIGINT < 0.2 * 4294967296 AS is_test
FROM heart_records
