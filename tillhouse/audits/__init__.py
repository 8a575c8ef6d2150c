"""Data quality audits for feed validation errors and violations of unenforced constraints."""
