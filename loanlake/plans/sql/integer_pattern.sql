-- A whole number, captured as group 1, with an optional fraction and ASCII white space around it.
'^[\s\x0B]*([+-]?[0-9]+)(\.[0-9]*)?[\s\x0B]*$'
