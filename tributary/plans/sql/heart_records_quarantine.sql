SELECT patient_id,
       CASE WHEN Age IS NULL THEN 'null_age'
            WHEN Cholesterol IS NULL THEN 'null_cholesterol'
            WHEN RestingBP IS NULL THEN 'null_restingbp'
            WHEN FastingBS IS NULL THEN 'null_fastingbs'
            ELSE 'null_label' END AS reason
FROM heart_records
WHERE Age IS NULL OR Cholesterol IS NULL OR RestingBP IS NULL OR FastingBS IS NULL OR HeartDisease IS NULL
