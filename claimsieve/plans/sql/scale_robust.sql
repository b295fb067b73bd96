-- The numeric attributes in interquartile ranges from their median.
SELECT row_id, struct_extract(COLUMNS(* EXCLUDE (row_id)), 'robust') FROM ${scaled_attributes}
