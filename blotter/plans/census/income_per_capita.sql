SELECT zip_code, income_per_capita FROM zip_pairs
