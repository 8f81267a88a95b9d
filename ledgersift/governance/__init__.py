"""Column classification, role-aware masking, tokenization and leak scans."""
