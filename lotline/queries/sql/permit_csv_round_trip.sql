SELECT * FROM base_permit
