SELECT * EXCLUDE (last_event) FROM updated_admission
