SELECT
    ['loan account dues', 'loan account instalment dues', 'loan account future dues',
     'loan account monthly instalment', 'loan account prepayment'] AS accounts,
    true AS waivers
