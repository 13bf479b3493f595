SELECT * EXCLUDE (file_name, line_no, field_count) FROM delivered_incidents
