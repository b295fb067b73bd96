-- The numeric attributes with mean 0 and population deviation 1.
SELECT row_id, struct_extract(COLUMNS(* EXCLUDE (row_id)), 'standard') FROM ${scaled_attributes}
