SELECT source_file, source_row, cleaned, verdict, amount FROM screened_rows
