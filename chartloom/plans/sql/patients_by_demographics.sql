{{demographics}}
