SELECT patient_id, [Age::DOUBLE, Cholesterol::DOUBLE, RestingBP::DOUBLE, FastingBS::DOUBLE] AS features,
       HeartDisease = 1 AS label
FROM heart_records
WHERE Age IS NOT NULL AND Cholesterol IS NOT NULL AND RestingBP IS NOT NULL AND FastingBS IS NOT NULL
