SELECT ['loan account dues', 'loan account instalment dues', 'loan account future dues'] AS accounts, false AS waivers
