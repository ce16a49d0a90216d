SELECT * EXCLUDE (try_no) FROM {{_model_rows}} WHERE try_no = 0
