-- Number of breaching readings.
SELECT count_if(NOT isnan(temperature_c) AND (temperature_c < 2.0 OR temperature_c > 8.0))::BIGINT AS breach_count FROM sensor_readings
