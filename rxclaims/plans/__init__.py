"""Jobs over a data folder: each function takes (spark, data_dir) and returns a DataFrame.

`data_dir` holds the Parquet tables (`<name>.parquet`): pharmacy_claims,
claim_file_lines, member_crosswalk, dispense_records and patient_documents.
"""
