SELECT 'ods_app_log' AS topic, seq, payload FROM app_logs
