SELECT table_name, column_name, business_key, bad_value FROM later_oversized_values
