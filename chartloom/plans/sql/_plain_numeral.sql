[numeral FOR numeral IN [printf('%.' || n || 'f', $input) FOR n IN range(1, 40)]
 IF isfinite($input) AND numeral::DOUBLE = $input][1]
