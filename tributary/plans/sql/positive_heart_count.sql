SELECT count(*)::BIGINT AS positives FROM heart_records WHERE HeartDisease = 1
