-- The numeric attributes from 0 to 1.
SELECT row_id, struct_extract(COLUMNS(* EXCLUDE (row_id)), 'minmax') FROM ${scaled_attributes}
