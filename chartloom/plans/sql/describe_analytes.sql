{{distributions}}
