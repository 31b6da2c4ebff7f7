-- uses: live_applications
SELECT
    lapp_id,
    a['lapp/*/channel_code'].shown[:50] AS channel_code,
    a['lapp/*/rcode'].shown[:50] AS referral_code,
    a['lapp/*/req_scheme_id'].shown[:50] AS requested_scheme,
    a['lapp/*/req_product_id'].shown[:100] AS req_product_id,
    a['lapp/*/loan_city'].shown AS loan_city,
    a['lapp/*/utm_source'].shown[:50] AS utm_source,
    a['lapp/*/utm_medium'].shown[:50] AS utm_medium,
    a['lapp/*/utm_source_medium'].shown[:50] AS utm_source_medium,
    a['lapp/*/utm_referrer'].shown AS utm_referrer,
    a['lapp/*/utm_campaign'].shown[:50] AS utm_campaign,
    a['lapp/*/utm_campaign_id'].shown[:100] AS utm_campaign_id,
    a['lapp/*/lapp_stage'].shown[:50] AS current_stage,
    coalesce(a['lapp/*/lapp_status'].text, '') AS current_status,
    a['lapp/*/nbfc'].shown[:100] AS nbfc,
    a['lapp/*/educational_qualification'].shown[:50] AS educational_qualification,
    a['lapp/*/employer_name'].shown[:255] AS employer_name,
    a['lapp/*/employment_year'].shown[:50] AS employment_year,
    a['lapp/*/gender'].shown[:50] AS gender,
    a['lapp/*/marital_status'].shown[:50] AS marital_status,
    a['lapp/*/job_type'].shown[:50] AS job_type,
    a['lapp/*/delivery_squad'].filled[:100] AS squad,
    a['lapp/*/lead_id'].filled[:100] AS lead_id,
    a['lapp/*/utm_device'].shown[:10] AS utm_device,
    a['lapp/*/utm_mobile_os'].shown[:10] AS utm_mobile_os,
    a['lapp/*/utm_term'].shown AS utm_term,
    a['lapp/*/gclid'].shown AS gclid,
    a['lapp/*/customer_id'].shown[:50] AS customer_id,
    a['lapp/*/dob'].filled AS dob,
    a['lapp/*/employment_duration'].shown AS employment_duration,
    a['lapp/*/emi_outflow'].shown AS emi_outflow,
    a['lapp/*/rent_outflow'].shown AS rent_outflow,
    a['lapp/*/utm_ad'].filled[:200] AS utm_ad,
    a['lapp/*/utm_adset'].filled[:200] AS utm_adset,
    a['lapp/*/utm_ad_id'].shown AS utm_ad_id,
    a['lapp/*/utm_time'].shown AS utm_time,
    a['lapp/*/relationship_manager'].filled AS relationship_manager,
    a['lapp/*/utm_origin'].filled AS utm_origin,
    a['lapp/*/utm_origin_flow'].filled AS utm_origin_flow,
    a['lapp/*/job_subtype'].filled AS job_subtype,
    a['lapp/*/end_use'].filled AS end_use,
    a['lapp/*/doc_combo'].filled AS doc_combo,
    a['lapp/*/kyc_method'].filled AS kyc_method,
    a['lapp/*/no_offers_reason'].filled AS no_offers_reason,
    a['lapp/*/no_offers_id'].filled AS no_offers_id,
    a['lapp/*/equifax_score'].filled AS equifax_score,
    a['lapp/*/equifax_writeoff'].filled AS equifax_writeoff,
    a['lapp/*/equifax_overdue'].filled AS equifax_overdue,
    a['lapp/*/equifax_temp_rejection'].filled AS equifax_temp_rejection,
    a['lapp/*/equifax_temp_reason'].filled AS equifax_temp_reason,
    a['lapp/*/mapp_id'].shown[:50] AS mapp_id,
    a['lapp/*/credit_score'].filled AS credit_score,
    a['lapp/*/non_financial_credit_score'].filled AS non_financial_credit_score,
    a['lapp/*/preferred_agreement_method'].shown AS preferred_agreement_method,
    a['lapp/*/lt_generic_fail'].shown AS lt_generic_fail
FROM live_applications
