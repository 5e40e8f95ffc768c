-- A decimal number with optional sign, fraction and exponent, and ASCII white space around it.
'[\s\x0B]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\x0B]*'
