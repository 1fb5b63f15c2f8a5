-- The text $1 if it is a decimal number.
CASE WHEN regexp_full_match($1, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN $1 END
