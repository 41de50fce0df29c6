SELECT * EXCLUDE (reason) FROM {{ sex_groups }}
