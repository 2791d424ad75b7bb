SELECT * FROM export_evidence
