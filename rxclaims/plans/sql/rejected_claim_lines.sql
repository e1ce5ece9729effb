SELECT claim_seq, source_file, reasons FROM checked WHERE len(reasons) > 0
