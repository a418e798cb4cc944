SELECT * EXCLUDE (dt_carga_etl) FROM updated_admission WHERE updates_applied > 0
