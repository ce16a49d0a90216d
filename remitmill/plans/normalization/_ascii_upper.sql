-- The column mixed_case with only its ASCII letters raised.
translate(mixed_case, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
