-- The text $1 with A to Z in lower case, and empty if it is null.
translate(coalesce($1, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
