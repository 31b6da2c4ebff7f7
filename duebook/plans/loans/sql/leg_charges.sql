-- uses: loan_legs
-- What each leg adds to each of the seven charges.
SELECT
    id,
    if(account = 'loan account processing fees'
       AND entry_set IN ('processing fees', 'gst processing fees'), net, 0) AS processing,
    if(account = 'loan account foreclosure fees'
       AND entry_set IN ('foreclosure fees', 'gst foreclosure fees'), net, 0) AS foreclosure,
    if(account = 'loan account late payment fees'
       AND entry_set IN ('late payment fees', 'gst late payment fees'), net, 0) AS late,
    if(account = 'broken period interest', -net, 0) AS broken_period,
    if(account = 'days interest', -net, 0) AS other,
    if(account = 'penalty interest', -net, 0) AS penalty,
    if(head = 'insurance dealer', -net, 0) AS insurance
FROM loan_legs
